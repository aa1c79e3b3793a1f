SELECT message_id, received_at, gateway, body, time_json, rate_json, samples_json,
       coalesce(fields['mappedLocationString'], '"unknown"') ->> '$' AS location_string,
       fields['sourceSystem'] ->> '$' AS source_system,
       coalesce(fields['unit'], '""') ->> '$' AS unit,
       rate_json::DOUBLE AS sampling_rate,
       time_json::DOUBLE AS observation_time,
       make_timestamp(
           trunc(observation_time)::BIGINT * 1000000
           + round_even((observation_time - trunc(observation_time)) * 1e6, 0)::BIGINT
       ) AS observed_at,
       date_trunc('second', observed_at) AS window_end,
       window_end - INTERVAL 364 DAYS AS window_start,
       coalesce(json_array_length(samples_json), 0)::BIGINT AS sample_count
FROM judged
WHERE status = 'ok'
