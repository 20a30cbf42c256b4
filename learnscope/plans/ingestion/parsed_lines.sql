-- Every line with its status and its unquoted fields.
WITH layouts(table_name, kinds) AS (
    VALUES ('customers', ['text', 'day']),
           ('courses', ['text', 'text', 'text', 'money', 'money']),
           ('purchases', ['text', 'text', 'text', 'day', 'money']),
           ('assessments', ['text', 'text', 'text', 'rate', 'rating', 'day']),
           ('logins', ['text', 'text', 'text', 'day', 'int'])
), cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw
    FROM csv_lines LEFT JOIN layouts USING (table_name)
), unquoted AS (
    SELECT *, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields
    FROM cut
), numbers AS (
    SELECT *, regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') AS is_number,
           try_cast(split_part(field, '.', 1) AS DOUBLE) AS whole,
           len(rtrim(split_part(field, '.', 2), '0')) AS places
    FROM (SELECT line_id, unnest(fields) AS field, unnest(kinds) AS kind FROM unquoted)
), faulty AS (
    SELECT line_id FROM numbers
    WHERE field IS NOT NULL AND CASE kind
        WHEN 'text' THEN true
        WHEN 'day' THEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND try_cast(field AS DATE) >= DATE '0001-01-01'
        WHEN 'money' THEN is_number AND abs(whole) < 1e10 AND places <= 2
        WHEN 'rate' THEN is_number AND abs(whole) < 10 AND places <= 2
        WHEN 'rating' THEN is_number AND abs(whole) < 10 AND places <= 1
        WHEN 'int' THEN is_number AND whole BETWEEN -2147483648 AND 2147483647 AND places = 0
    END IS NOT TRUE
)
SELECT line_id, file_name, table_name, export_date, fields,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN (array_to_string(raw, ',') = line_text AND len(raw) = len(kinds)) IS NOT TRUE
                THEN 'bad_shape'
            WHEN line_id IN (FROM faulty) THEN 'bad_value'
            WHEN fields[1] IS NULL THEN 'no_id'
            ELSE 'loaded' END AS status
FROM unquoted
