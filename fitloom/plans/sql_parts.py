"""DuckDB SQL fragments shared by the ``*_SQL`` statements of both studies."""

from collections.abc import Sequence


def format_each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Format the template with each name (``{0}``) and its 1-based index (``{1}``), then join."""
    return separator.join(
        template.format(name, i) for i, name in enumerate(names, start=1)
    )


def finite_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def all_finite_sql(columns: Sequence[str]) -> str:
    return format_each("isfinite({0})", columns, " AND ")


def argmax_sql(list_expr: str) -> str:
    return f"CAST(list_position({list_expr}, list_max({list_expr})) - 1 AS BIGINT)"


def correlations_sql(values_sql: str, features: Sequence[str]) -> str:
    """Build SQL for the correlation matrix, given non-missing ``id, feature, value`` rows."""
    return f"""
        WITH v AS ({values_sql}), names AS (SELECT unnest({list(features)}) AS name),
        found AS (
            SELECT x.feature AS feature_x, y.feature AS feature_y, count(*) AS n_pairs,
                   CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
                        THEN corr(x.value, y.value) END AS r
            FROM v x JOIN v y USING (id) GROUP BY ALL)
        SELECT feature_x, feature_y, coalesce(n_pairs, 0) AS n_pairs, r
        FROM (SELECT x.name AS feature_x, y.name AS feature_y FROM names x, names y)
        LEFT JOIN found USING (feature_x, feature_y)"""


def class_report_sql(predictions_sql: str) -> str:
    """Build SQL for per-model classification reports from ``model_name, target, guessed`` rows."""
    return f"""
        WITH coded AS ({predictions_sql}),
        classes AS (SELECT DISTINCT model_name, unnest([target, guessed]) AS code FROM coded),
        scores AS (
            SELECT model_name, code, count(*) FILTER (target = code) AS support,
                   coalesce(avg((target = code)::INT) FILTER (guessed = code), 0) AS p,
                   coalesce(avg((guessed = code)::INT) FILTER (target = code), 0) AS r,
                   coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
            FROM classes JOIN coded USING (model_name) GROUP BY model_name, code)
        SELECT model_name, code::VARCHAR AS label, name, p AS precision, r AS recall, f1, support
        FROM scores LEFT JOIN species ON target = code
        UNION ALL
        SELECT model_name, 'macro avg', NULL, avg(p), avg(r), avg(f1), sum(support)::BIGINT
        FROM scores GROUP BY model_name
        UNION ALL
        SELECT model_name, 'weighted avg', NULL, weighted_avg(p, support),
               weighted_avg(r, support), weighted_avg(f1, support), sum(support)::BIGINT
        FROM scores GROUP BY model_name
        UNION ALL
        SELECT model_name, 'accuracy', NULL, NULL, NULL, avg((guessed = target)::INT), count(*)
        FROM coded GROUP BY model_name"""


def standardized_inputs_sql(relation: str, key: str, features: Sequence[str]) -> str:
    """Build SQL that applies the saved scalers to rows whose features are all finite.

    The query returns ``id, feature, position, value``.
    """
    return f"""
        SELECT {key} AS id, feature, list_position({list(features)}, feature) AS position,
               (raw - shift) / spread AS value
        FROM (SELECT * FROM {relation} WHERE {all_finite_sql(features)})
             UNPIVOT (raw FOR feature IN ({", ".join(features)}))
        JOIN saved_scalers USING (feature)"""


def forward_pass_sql(inputs_sql: str, model_name: str, layers: int) -> str:
    """Build SQL for the forward pass of a saved network, with ReLU between layers.

    The query returns the final layer as ``id, outputs``.
    """
    for layer in range(1, layers + 1):
        weighted_sum = "any_value(bias) + sum(weights[i.position] * i.value)"
        inputs_sql = f"""
            SELECT id, unit + 1 AS position,
                   {weighted_sum if layer == layers else f"greatest({weighted_sum}, 0)"} AS value
            FROM ({inputs_sql}) i JOIN saved_units ON model_name = '{model_name}' AND layer = {layer}
            GROUP BY id, unit"""
    return f"SELECT id, list(value ORDER BY position) AS outputs FROM ({inputs_sql}) GROUP BY id"


def leaf_values_sql(inputs_sql: str, model_name: str) -> str:
    """Build SQL that traverses each tree of a saved ensemble.

    The query returns ``id, leaf_value`` per input and tree, with null if no leaf is reached.
    """
    return f"""
        WITH RECURSIVE inputs AS MATERIALIZED ({inputs_sql}),
        nodes AS (SELECT * FROM saved_trees WHERE model_name = '{model_name}'),
        roots AS (
            SELECT id, tree, 0 AS node FROM inputs, (SELECT DISTINCT tree FROM nodes)
            WHERE position = 1),
        walk AS (
            FROM roots
            UNION ALL
            SELECT id, tree, CASE WHEN value <= threshold THEN left_node
                                  WHEN value > threshold THEN right_node END
            FROM walk JOIN nodes USING (tree, node) JOIN inputs USING (id, feature)
            WHERE leaf_value IS NULL),
        leaves AS (FROM walk JOIN nodes USING (tree, node) WHERE leaf_value IS NOT NULL)
        SELECT id, leaf_value FROM roots LEFT JOIN leaves USING (id, tree)"""
