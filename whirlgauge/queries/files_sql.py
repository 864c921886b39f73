"""The queries on CSV lines, stated a second time in DuckDB SQL. The tests compare the two."""

_NUMBER_PATTERN = r"[[:space:]]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:infinity))|(?i:nan))[[:space:]]*"

_LINES_CTE = f"""
lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           regexp_full_match(line_text, '[[:space:]]*') AS is_blank,
           string_split(line_text, ',') AS fields,
           [regexp_full_match(field, '{_NUMBER_PATTERN}') FOR field IN string_split(line_text, ',')[1:5]] AS are_numbers
    FROM csv_lines
)"""

_SAMPLES_CTE = f"""{_LINES_CTE},
samples AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS sample_id,
           fields[1]::DOUBLE AS v_in, fields[2]::DOUBLE AS measured_rpm, fields[3]::DOUBLE AS vibration_1,
           fields[4]::DOUBLE AS vibration_2, fields[5]::DOUBLE AS vibration_3
    FROM lines WHERE NOT is_header AND are_numbers = [true, true, true, true, true]
)"""

_HEADERS_CTE = rf"""{_LINES_CTE},
headers AS (
    SELECT file_name, [regexp_replace(name, '(?s)^"(.*)"$', '\1')
                       FOR name IN string_split(regexp_replace(line_text, '^\x{{FEFF}}', ''), ',')] AS names
    FROM lines WHERE is_header
)"""

LOADED_SAMPLES = f"WITH {_SAMPLES_CTE} SELECT * FROM samples"

ROWS_BY_HEADER = rf"""
WITH {_HEADERS_CTE},
parsed AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no, names,
           [CASE WHEN regexp_full_match(bare, '{_NUMBER_PATTERN}') THEN TRY_CAST(bare AS DOUBLE) END
            FOR bare IN [regexp_replace(field, '(?s)^"(.*)"$', '\1') FOR field IN fields]] AS numbers
    FROM lines JOIN headers USING (file_name)
    WHERE NOT is_header AND NOT is_blank AND list_has_all(names, ['Vibration_1', 'Vibration_2', 'Vibration_3'])
)
SELECT file_name, row_no,
       numbers[list_position(names, 'V_in')] AS v_in,
       numbers[list_position(names, 'Measured_RPM')] AS measured_rpm,
       numbers[list_position(names, 'Vibration_1')] AS vibration_1,
       numbers[list_position(names, 'Vibration_2')] AS vibration_2,
       numbers[list_position(names, 'Vibration_3')] AS vibration_3
FROM parsed
"""

MISSING_COLUMNS = f"""
WITH {_HEADERS_CTE},
needed AS (SELECT *, unnest(['Vibration_1', 'Vibration_2', 'Vibration_3']) AS missing_column FROM headers)
SELECT file_name, missing_column FROM needed WHERE NOT list_contains(names, missing_column)
"""

REJECTED_LINES = f"""
WITH {_LINES_CTE}
SELECT file_name, line_no,
       CASE WHEN is_blank THEN 'blank' WHEN len(fields) < 5 THEN 'too_few_fields' ELSE 'not_a_number' END AS reason,
       CASE WHEN len(fields) >= 5 THEN list_position(are_numbers, false) END AS bad_field, line_text
FROM lines WHERE NOT is_header AND are_numbers != [true, true, true, true, true]
"""

FILE_CATALOG = rf"""
WITH {_LINES_CTE},
files AS (
    SELECT file_name, regexp_replace(file_name, '\.csv$', '') AS recording,
           bool_or(is_header AND regexp_matches(
               line_text, '^\x{{FEFF}}?V_in,Measured_RPM,Vibration_1,Vibration_2,Vibration_3(,|$)')) AS header_ok,
           count(*) - 1 AS n_lines,
           count(*) FILTER (NOT is_header AND are_numbers = [true, true, true, true, true]) AS n_samples
    FROM lines GROUP BY file_name
),
named AS (SELECT *, nullif(regexp_extract(recording, '[0-4][DE]$'), '') AS suffix FROM files)
SELECT file_name, recording, suffix[1]::INT AS level, suffix[2] AS purpose, (suffix[1] != '0')::INT AS label,
       header_ok, n_lines, n_samples, n_samples // 4096 AS n_frames, (n_samples % 4096)::INT AS n_tail
FROM named
"""

DATABASE_TOTALS = f"""
WITH {_SAMPLES_CTE},
stored AS (
    SELECT *, [v_in, measured_rpm, vibration_1, vibration_2, vibration_3] AS measured FROM samples
)
SELECT file_name, count(*) AS n_rows, min(sample_id) AS min_id, max(sample_id) AS max_id,
       sum(len([x FOR x IN measured IF NOT isfinite(x)]))::BIGINT AS n_nulls,
       sum(sample_id * list_sum([if(isfinite(x), abs(x), 0) FOR x IN measured[3:5]])) AS weighted_sum
FROM stored GROUP BY file_name
"""
