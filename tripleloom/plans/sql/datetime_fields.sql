WITH dates AS (
    SELECT *, if(instant IS NULL, NULL, o) AS text FROM valued WHERE p = '{kg}orderDate'
),
written AS (
    SELECT *, regexp_extract(text, '^.{19}(\.\d{1,6})?')::TIMESTAMP AS clock FROM dates
)
SELECT s, o, o_kind, o_dt, o_lang,
    year(clock)::INTEGER AS year, month(clock)::INTEGER AS month, day(clock)::INTEGER AS day,
    hour(clock)::INTEGER AS hours, minute(clock)::INTEGER AS minutes,
    (microsecond(clock) * 0.000001)::DECIMAL(8, 6) AS seconds,
    regexp_replace(text, '^.{19}[.0-9]*', '') AS zone_text,
    if(zone_text = '', NULL, date_diff('minute', instant, clock))::INTEGER AS offset_minutes
FROM written
