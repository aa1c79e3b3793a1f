WITH printed AS (
    SELECT message_id, samples_json,
           [
               CASE WHEN regexp_full_match(item::VARCHAR, '-?\d+') THEN item::VARCHAR
                    ELSE item::DOUBLE::VARCHAR END
               FOR item IN list_concat([time_json, rate_json], json_extract(samples_json, '$[*]'))
           ] AS texts
    FROM valid_frames
)
SELECT message_id, texts[1] AS time_text, coalesce(texts[2], '') AS rate_text,
       CASE WHEN json_type(samples_json) = 'ARRAY'
            THEN concat('[', array_to_string([coalesce(t, 'None') FOR t IN texts[3:]], ', '), ']')
            ELSE '' END AS samples_text
FROM printed
