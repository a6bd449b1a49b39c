"""Helpers shared by the classification and regression studies."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, fields, is_dataclass, replace

from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.network import Network
from fitloom.models.network_training import TrainedNetwork
from fitloom.operators.split import Split
from fitloom.sources.folders import OutputFolder
from fitloom.sources.shared import checkpointed
from fitloom.sources.small import create_local_df


def validate_column_names(names: Sequence[str], reserved: Sequence[str]) -> None:
    """Raise ``ValueError`` for duplicate or reserved column names, ignoring case."""
    lowercase_names = [name.lower() for name in (*names, *reserved)]
    if conflicts := sorted(
        {name for name in names if lowercase_names.count(name.lower()) > 1}
    ):
        raise ValueError(
            f"rename {', '.join(conflicts)}: used twice, or by the study itself"
        )


def with_settings[Settings](
    study: Settings, overrides: Mapping[str, object] | None
) -> Settings:
    """Return a copy of the study with overrides applied, e.g. ``{"forest": {"trees": 50}}``."""
    field_names = [field.name for field in fields(study)]
    updates = {}
    for name, value in (overrides or {}).items():
        if name not in field_names:
            raise ValueError(
                f"there is no setting {name}, only {', '.join(field_names)}"
            )
        if is_dataclass(getattr(study, name)) and isinstance(value, Mapping):
            value = with_settings(getattr(study, name), value)
        updates[name] = tuple(value) if isinstance(value, list) else value
    return replace(study, **updates)


def store_settings(output: OutputFolder, study: object, **metadata) -> None:
    """Save the study's settings. Raise ``ValueError`` if the folder already has different ones."""
    settings_json = json.dumps(
        {"kind": type(study).__name__, "study": asdict(study), **metadata}
    )
    stored_df = output.write(
        "settings", create_local_df(output.spark, [(settings_json,)], "json string")
    )
    if stored_df.first().json != settings_json:
        raise ValueError(
            f"{output.path} holds a study with other settings; use a new folder"
        )


def load_settings(folder: OutputFolder) -> dict:
    if not folder.has("settings"):
        raise ValueError(f"{folder.path} holds no study")
    return json.loads(folder.read("settings").first().json)


def require_finished(folder: OutputFolder, last_stage: str) -> None:
    if not folder.has(last_stage):
        raise ValueError(
            f"the study in {folder.path} is unfinished; run it again to finish it"
        )


@contextmanager
def stored_split(split: Split) -> Iterator[Split]:
    """Checkpoint the split so that it is not recomputed for every action during training."""
    with checkpointed(split.rows) as df:
        yield split.with_rows(df)


def stored_network(
    folder: OutputFolder, train: Callable[[CheckpointStore], TrainedNetwork]
) -> Network:
    """Train the network, resuming from ``progress`` if present, and save ``units`` and ``history``."""
    trained = train(CheckpointStore(folder.child("progress")))
    folder.write("units", trained.network.to_table(folder.spark, "network"))
    folder.write("history", trained.history(folder.spark))
    return trained.network
