SELECT table_name, file_name,
       count(*) FILTER (status = 'header') AS headers,
       count(*) FILTER (status = 'loaded') AS loaded,
       count(*) FILTER (status = 'bad_shape') AS bad_shape,
       count(*) FILTER (status = 'bad_value') AS bad_value,
       count(*) FILTER (status = 'no_id') AS no_id,
       count(DISTINCT fields[1]) FILTER (status = 'loaded') AS distinct_ids
FROM ${parsed_lines} GROUP BY table_name, file_name
