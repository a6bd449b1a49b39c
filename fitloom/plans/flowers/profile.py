"""Profile the flower dataset to produce the tables used in the study's plots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import all_finite
from fitloom.operators.columns import decode_label
from fitloom.operators.correlation import correlations
from fitloom.operators.density import class_densities
from fitloom.operators.histograms import histograms, pair_bins, scatter_points
from fitloom.operators.profile import group_means
from fitloom.operators.sampling import head, stratified_sample
from fitloom.operators.separation import class_separation
from fitloom.plans.flowers.data import (
    NUM_CLASSES,
    FEATURES,
    FLOWER_FEATURES_SQL,
    MEASUREMENTS,
    NUMERIC_COLUMNS,
    STUDY,
    read_flowers,
    read_species_names,
)
from fitloom.plans.sql_parts import all_finite_sql, correlations_sql, format_each

_SAMPLE_PER_SPECIES = 150


def preview_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five flowers by id, with derived features and species names."""
    preview = head(
        read_flowers(spark, data_dir).select("flower_id", *NUMERIC_COLUMNS), "flower_id"
    )
    return decode_label(preview, "target", read_species_names(spark, data_dir), "name")


def species_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and column means for each species."""
    columns = (*MEASUREMENTS, "target", "petal_area", "petal_ratio")
    means = group_means(
        _read_labelled_flowers(spark, data_dir), ["species"], columns, count="n_flowers"
    )
    return _with_species_names(means, data_dir)


def flower_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the six features and the target."""
    return correlations(
        nullify_unknown_targets(read_flowers(spark, data_dir)), NUMERIC_COLUMNS
    )


def flower_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each feature and the target."""
    return histograms(
        nullify_unknown_targets(read_flowers(spark, data_dir)), NUMERIC_COLUMNS
    )


def species_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each measurement and species."""
    return _with_species_names(
        class_densities(
            _read_labelled_flowers(spark, data_dir), MEASUREMENTS, "species"
        ),
        data_dir,
    )


def approx_species_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves to within 1% of their peak; cheap even at high cardinality."""
    densities = class_densities(
        _read_labelled_flowers(spark, data_dir), MEASUREMENTS, "species", exact=False
    )
    return _with_species_names(densities, data_dir)


def species_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram per species for every pair of measurements."""
    return _with_species_names(
        pair_bins(_read_labelled_flowers(spark, data_dir), MEASUREMENTS, "species"),
        data_dir,
    )


def sepal_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flowers by species, sepal length and sepal width."""
    points = scatter_points(
        _read_labelled_flowers(spark, data_dir),
        "sepal_length",
        "sepal_width",
        "species",
    )
    return _with_species_names(points, data_dir)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 150 flowers per species, all with finite measurements."""
    complete = _read_labelled_flowers(spark, data_dir).filter(all_finite(MEASUREMENTS))
    candidates = complete.select("flower_id", "species", *MEASUREMENTS)
    sample = stratified_sample(candidates, "species", "flower_id", _SAMPLE_PER_SPECIES)
    return _with_species_names(sample, data_dir)


def species_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature separates each pair of species, using exact AUC."""
    return class_separation(
        read_flowers(spark, data_dir), FEATURES, "target", range(NUM_CLASSES)
    )


def nullify_unknown_targets(flowers: DataFrame) -> DataFrame:
    """Set unknown species codes to null so they do not distort the target's statistics."""
    return flowers.withColumn("target", F.when(STUDY.has_class(), F.col("target")))


def _read_labelled_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flowers with a valid ``species`` code for grouping; only results are decoded to names."""
    flowers = read_flowers(spark, data_dir).filter(STUDY.has_class())
    return flowers.withColumn("species", F.col("target"))


def _with_species_names(df: DataFrame, data_dir: str) -> DataFrame:
    species_names = read_species_names(df.sparkSession, data_dir)
    return decode_label(df, "species", species_names, "species").withColumnRenamed(
        "species", "name"
    )


def non_null_values_sql(source: str, key: str) -> str:
    """Build SQL for ``id, code, feature, value`` per non-null value in the seven numeric columns."""
    return f"""
        SELECT {key} AS id, code, feature, value
        FROM (SELECT * REPLACE (CASE WHEN target IN (0, 1, 2) THEN target::DOUBLE END AS target),
                     target AS code FROM {source})
             UNPIVOT (value FOR feature IN ({", ".join(NUMERIC_COLUMNS)}))"""


def _bins_sql(num_bins: int) -> str:
    """Build SQL for equal-width bins (``feature, bin, lo, hi, closed``) over the CTE ``v``."""
    return f"""
        SELECT feature, bin::INT AS bin, bin * ((high - low) / {num_bins}) + low AS lo,
               bin = {num_bins - 1} AS closed,
               CASE WHEN closed THEN high ELSE (bin + 1) * ((high - low) / {num_bins}) + low END AS hi
        FROM (SELECT feature, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS room,
                     min(value) - room AS low, max(value) + room AS high
              FROM v GROUP BY feature), range({num_bins}) bins(bin)"""


_IN_BIN_SQL = "v.feature = b.feature AND value >= lo AND (value < hi OR closed)"


def histograms_sql(values_sql: str) -> str:
    return f"""
        WITH v AS ({values_sql})
        SELECT b.feature, bin, lo, hi, count(value) AS n
        FROM ({_bins_sql(50)}) b LEFT JOIN v ON {_IN_BIN_SQL} GROUP BY ALL"""


_VALUES_SQL = non_null_values_sql(FLOWER_FEATURES_SQL, "flower_id")

_NAMED_MEASUREMENTS_SQL = f"""
    SELECT id, name, feature, value FROM ({_VALUES_SQL}) JOIN species ON target = code
    WHERE feature IN {MEASUREMENTS}"""

PREVIEW_FLOWERS_SQL = f"""
    SELECT flower_id, {format_each("f.{0}", MEASUREMENTS)}, petal_area, petal_ratio, f.target, name
    FROM flowers f JOIN {FLOWER_FEATURES_SQL} USING (flower_id)
    LEFT JOIN species s ON s.target = f.target ORDER BY flower_id LIMIT 5"""

SPECIES_MEANS_SQL = f"""
    SELECT name, count(*) AS n_flowers, {format_each("avg({0}) AS {0}", MEASUREMENTS)},
           avg(target) AS target, avg(petal_area) AS petal_area, avg(petal_ratio) AS petal_ratio
    FROM {FLOWER_FEATURES_SQL} JOIN species USING (target) GROUP BY name"""

FLOWER_CORRELATIONS_SQL = correlations_sql(_VALUES_SQL, NUMERIC_COLUMNS)

FLOWER_HISTOGRAMS_SQL = histograms_sql(_VALUES_SQL)

SPECIES_DENSITIES_SQL = f"""
    WITH v AS ({_NAMED_MEASUREMENTS_SQL}),
    curves AS (
        SELECT feature, name, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS low,
               max(value) AS high, sum(count(*)) OVER (PARTITION BY feature) AS total
        FROM v GROUP BY feature, name),
    grid AS (
        SELECT *, low - 3 * h + point * (high - low + 6 * h) / 199 AS x
        FROM curves, range(200) points(point) WHERE low < high),
    heights AS (
        SELECT feature, name, point, x,
               sum(exp(-pow((x - value) / h, 2) / 2) / (total * h * sqrt(2 * pi()))) AS height
        FROM grid JOIN v USING (feature, name) GROUP BY ALL)
    SELECT feature, name, point::INT AS point, x,
           CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
    FROM heights"""

SPECIES_PAIR_BINS_SQL = f"""
    WITH v AS ({_NAMED_MEASUREMENTS_SQL}),
    placed AS (
        SELECT id, name, v.feature, bin, list_position({list(MEASUREMENTS)}, v.feature) AS place
        FROM ({_bins_sql(20)}) b JOIN v ON {_IN_BIN_SQL})
    SELECT x.feature AS feature_x, y.feature AS feature_y, x.name,
           x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
    FROM placed x JOIN placed y ON x.id = y.id AND x.place < y.place GROUP BY ALL"""

SEPAL_SCATTER_POINTS_SQL = """
    SELECT name, sepal_length, sepal_width, count(*) AS n
    FROM flowers JOIN species USING (target)
    WHERE isfinite(sepal_length) AND isfinite(sepal_width) GROUP BY ALL"""

SCATTER_SAMPLE_SQL = f"""
    SELECT flower_id, name, {", ".join(MEASUREMENTS)}
    FROM flowers JOIN species USING (target) WHERE {all_finite_sql(MEASUREMENTS)}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY md5('42:' || flower_id))
            <= {_SAMPLE_PER_SPECIES}"""

SPECIES_SEPARATION_SQL = f"""
    WITH pairs AS (
        SELECT * FROM (SELECT unnest({list(FEATURES)}) AS feature),
                      (VALUES (0, 1), (0, 2), (1, 2)) classes(class_a, class_b)),
    ranked AS (
        SELECT p.*, code,
               rank() OVER (PARTITION BY p.feature, class_a, class_b ORDER BY value)
               + (count(*) OVER (PARTITION BY p.feature, class_a, class_b, value) - 1) / 2 AS place
        FROM pairs p LEFT JOIN ({_VALUES_SQL}) v
             ON v.feature = p.feature AND code IN (class_a, class_b))
    SELECT feature, class_a::BIGINT AS class_a, class_b::BIGINT AS class_b,
           count(*) FILTER (code = class_a) AS n_a, count(*) FILTER (code = class_b) AS n_b,
           (sum(place) FILTER (code = class_b) - n_b * (n_b + 1) / 2) / nullif(n_a * n_b, 0) AS auc
    FROM ranked GROUP BY feature, class_a, class_b"""
