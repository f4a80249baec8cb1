"""DuckDB SQL fragments shared by the ``_SQL`` statements."""

from __future__ import annotations

from collections.abc import Iterable

from modelyard.sources.tables import BRAKE_FLAGS, BRAKE_INPUTS, TUMOR_FEATURES


def expand_template(
    template: str, names: Iterable[str] = TUMOR_FEATURES, separator: str = ", "
) -> str:
    """Render ``template`` once per name, replacing each ``@`` with the name, and join with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def present(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr} END"


def keyed_uniform_sql(seed: object, key: str) -> str:
    """Build SQL that hashes ``seed`` and ``key`` to a deterministic uniform value in [0, 1)."""
    return f"(('0x' || md5('{seed}:' || {key})[:8])::BIGINT / 4294967296)"


def graded(auc: str) -> str:
    """Build SQL that grades an AUC as good, fair or poor using the default thresholds."""
    return f"CASE WHEN {auc} >= 0.7 THEN 'good' WHEN {auc} <= 0.3 THEN 'poor' WHEN {auc} > 0.3 THEN 'fair' END"


def json_string_sql(expr: str) -> str:
    """Build SQL that extracts a JSON string value, or null for any other JSON type."""
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr}) ->> '$' END"


def is_json_number_sql(expr: str) -> str:
    """Build a SQL predicate that checks whether a JSON value is a number. It never evaluates to null."""
    return f"coalesce(json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)"


def accuracy_and_auc_sql(table: str, group_cols: str) -> str:
    """Build SQL for accuracy and rank-sum ROC AUC per group, from a table with ``diagnosis`` and ``p`` columns."""
    return f"""
    SELECT {group_cols}, count(*) AS row_count, avg(((p > 0.5) = m)::INT) AS accuracy,
           (sum(midrank) FILTER (m) - count_if(m) * (count_if(m) + 1) / 2)
               / nullif(count_if(m) * count_if(NOT m), 0) AS area_under_roc
    FROM (SELECT *, diagnosis = 'M' AS m,
                 rank() OVER (PARTITION BY {group_cols} ORDER BY p)
                     + (count(*) OVER (PARTITION BY {group_cols}, p) - 1) / 2 AS midrank
          FROM {table})
    GROUP BY {group_cols}"""


BRAKE_NUMERIC_INPUTS = [name for name in BRAKE_INPUTS if name != "road_type"]

BRAKE_CHECKS = {
    "brake_time_sec": "BETWEEN 0 AND 120",
    "brake_distance_ft": "BETWEEN 0 AND 120",
    "road_type": "IN ('residential', 'main road', 'highway')",
    "braking_score": "BETWEEN 0 AND 400",
    **dict.fromkeys(BRAKE_FLAGS, "IN (0, 1)"),
    "travel_speed": "BETWEEN 0 AND 1230",
}
VALID_BRAKE_EVENT = " AND ".join(
    f"coalesce({name} {check}, false)" for name, check in BRAKE_CHECKS.items()
)


def driver_scores_sql(table: str, key_cols: str) -> str:
    """Build SQL for the three class probabilities and ``predicted``, per event key and pretrained model version."""
    return f"""
    SELECT {key_cols}, model_version,
           {expand_template("sum(p) FILTER (unit = '@') AS p_@", ("aggressive", "distracted", "quality"))},
           first(unit ORDER BY s DESC, unit) AS predicted
    FROM (SELECT *, exp(s - top) / sum(exp(s - top)) OVER (PARTITION BY {key_cols}, model_version) AS p
          FROM (SELECT {key_cols}, w.model_version, unit,
                       sum(weight * CASE term WHEN 'bias' THEN 1 WHEN 'road_type=' || road_type THEN 1
                                    {expand_template("WHEN '@' THEN @::DOUBLE", BRAKE_NUMERIC_INPUTS, " ")} ELSE 0 END) AS s,
                       max(s) OVER (PARTITION BY {key_cols}, w.model_version) AS top
                FROM {table} JOIN model_weights w ON w.model_name = 'driver_logit'
                GROUP BY {key_cols}, w.model_version, unit))
    GROUP BY ALL"""


LABELLED_TUMORS = f"(FROM tumors WHERE diagnosis IN ('B', 'M') AND {expand_template('isfinite(@)', separator=' AND ')})"


def logit_scores_sql(table: str, keep_cols: str) -> str:
    """Build SQL for the logit ``s`` and rounded probability ``p``, per tumour and pretrained logistic model version."""
    return f"""
    SELECT {keep_cols}, model_version,
           CASE WHEN count(x) = count(*) THEN sum(weight * x) END AS s, round(1 / (1 + exp(-s)), 6) AS p
    FROM (SELECT {keep_cols}, w.model_version, weight,
                 CASE term WHEN 'bias' THEN 1 {expand_template(f"WHEN '@' THEN {present('@')}", separator=" ")} ELSE 0 END AS x
          FROM {table} JOIN model_weights w ON w.model_name = 'tumor_logit')
    GROUP BY {keep_cols}, model_version"""


def normalized(table: str) -> str:
    """Build SQL for the normalised value ``z``, per tumour, pretrained network version and feature (``term``)."""
    return f"""
    SELECT id, diagnosis, model_version, term, norm0 + (x - orig0) * (norm1 - norm0) / nullif(orig1 - orig0, 0) AS z
    FROM (SELECT id, diagnosis, unnest([{expand_template("'@'")}]) AS term, unnest([{expand_template(present("@"))}]) AS x FROM {table})
    JOIN (SELECT model_version, unit AS measure,
                 {expand_template("max(weight) FILTER (term = '@') AS @", ("orig0", "norm0", "orig1", "norm1"))}
          FROM model_weights WHERE model_name = 'tumor_network' AND layer = 'knots' GROUP BY ALL) ON measure = term"""


def network_scores_sql(inputs_sql: str, keep_cols: str) -> str:
    """Build SQL for the network's unrounded malignancy probability ``p``, from :func:`normalized` inputs."""
    return f"""
    WITH net AS (SELECT *, sum(if(term = 'bias', weight, 0)) OVER (PARTITION BY model_version, layer, unit) AS bias
                 FROM model_weights WHERE model_name = 'tumor_network'),
         hidden AS (SELECT {keep_cols}, model_version, unit AS source,
                           CASE WHEN count(z) = count(*) THEN tanh(min(bias) + sum(weight * z)) END AS h
                    FROM ({inputs_sql}) JOIN net USING (model_version, term) WHERE layer = 'hidden' GROUP BY ALL),
         outputs AS (SELECT {keep_cols}, model_version, unit, min(bias) + sum(weight * h) AS s
                     FROM hidden JOIN net USING (model_version) WHERE layer = 'output' AND term = source GROUP BY ALL)
    SELECT {keep_cols}, model_version, sum(exp(s)) FILTER (unit = 'M') / sum(exp(s)) AS p FROM outputs GROUP BY ALL"""


_CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'

UPLOADS_CTE = rf"""
    bare AS (SELECT file_id, line_no, regexp_replace(regexp_replace(line_text, '^\x{{FEFF}}', ''), '\r$', '') AS line
             FROM tumor_csv_lines),
    parsed AS (SELECT file_id, line_no,
                      [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                       FOR f IN regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1)] AS fields
               FROM bare WHERE line <> '' AND regexp_full_match(line, '(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*')),
    headers AS (SELECT file_id, fields AS names, [replace(n, ' ', '_') FOR n IN fields] AS clean
                FROM parsed WHERE line_no = 1),
    records AS (FROM parsed JOIN headers USING (file_id) WHERE line_no > 1 AND len(fields) = len(names))"""


def field(name: str, header_col: str = "clean") -> str:
    """Build SQL that looks up a CSV field by header name; null if the field is missing, empty or NA."""
    return f"nullif(nullif(fields[list_position({header_col}, '{name}')], ''), 'NA')"


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    """Build SQL that parses a string of ASCII digits as an integer; null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS {data_type}) END"


def decimal(expr: str) -> str:
    """Build SQL that parses a decimal string as a double; null if invalid or non-finite."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {present(f'try_cast({expr} AS DOUBLE)')} END"


UPLOADED_TUMORS = f"""
    SELECT file_id, line_no, {parse_integer_sql(field("id"))} AS id, {field("diagnosis")} AS diagnosis,
           {expand_template(decimal(field("@")) + " AS @")}
    FROM records"""

REQUESTS_CTE = """
    calls AS (SELECT DISTINCT call_id, model_name, model_version, try_cast(request_body AS JSON) AS body
              FROM scoring_calls),
    listed AS (SELECT *, if(json_type(body) = 'ARRAY', body, body -> '$.args.input_json') -> '$[*]' AS items
               FROM calls),
    requests AS (SELECT call_id, model_name, model_version AS asked_version,
                        if(list_bool_and([json_type(i) = 'OBJECT' FOR i IN items]), items, NULL) AS records
                 FROM listed),
    request_records AS (SELECT * EXCLUDE (records), generate_subscripts(records, 1)::INT AS record_no,
                               unnest(records) AS record
                        FROM requests)"""

PROJECTS_CTE = f"""
    objects AS (SELECT line_id, try_cast(line_text AS JSON) AS j FROM bank_project_lines WHERE json_type(j) = 'OBJECT'),
    projects AS (SELECT line_id, {expand_template(json_string_sql("j -> '$.@'") + " AS @", ("id", "borrower", "regionname"))},
                        [{json_string_sql("json_extract(s, '$.Name')")}
                         FOR s IN CASE json_type(j -> '$.sector') WHEN 'ARRAY' THEN j -> '$.sector[*]'
                                       WHEN 'OBJECT' THEN [json_extract(j, '$.sector')] END] AS sector_names
                 FROM objects)"""

DATED_SIGHTINGS = """
    SELECT *, CASE WHEN regexp_full_match(reports, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} *')
                   THEN try_strptime(trim(reports), '%m/%d/%y')::DATE END AS report_date
    FROM sightings"""
