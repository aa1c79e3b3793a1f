WITH keyed AS (
    SELECT message_id, map(list(key), list(coalesce(value, 'null'::JSON))) AS fields
    FROM members
    GROUP BY ALL
), picked AS (
    SELECT *,
           fields['observationTime'] AS time_json,
           fields['samplingRate'] AS rate_json,
           fields['numericValues'] AS wrapper,
           json_extract(wrapper, '$.value') AS samples_json,
           ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'] AS number_or_null
    FROM messages LEFT JOIN keyed USING (message_id)
)
SELECT *,
       CASE WHEN NOT is_object THEN 'malformed_json'
            WHEN coalesce(json_type(time_json), 'NULL') = 'NULL' THEN 'missing_time'
            WHEN json_type(time_json) NOT IN number_or_null THEN 'bad_time'
            WHEN time_json::DOUBLE < -62135596800 OR time_json::DOUBLE >= 253402300800
                THEN 'bad_time'
            WHEN time_json::DOUBLE = 0 THEN 'zero_time'
            WHEN json_type(wrapper) != 'OBJECT' AND wrapper::VARCHAR != '""'
                OR json_type(samples_json) NOT IN ('ARRAY', 'NULL')
                OR NOT list_has_all(number_or_null, json_type(samples_json, '$[*]'))
                OR json_type(rate_json) NOT IN number_or_null THEN 'bad_payload'
            ELSE 'ok' END AS status
FROM picked
