-- A file is UTF-8 when every line decodes; else CP1252 unless a byte CP1252 leaves undefined occurs; else Latin-1.
SELECT source_file,
       CASE WHEN bool_and(try(decode(line)) IS NOT NULL) THEN 'utf-8-sig'
            WHEN bool_or(regexp_matches(hex(line), '^(?:[0-9A-F]{2})*?(?:81|8D|8F|90|9D)')) THEN 'latin-1'
            ELSE 'cp1252' END AS source_encoding
FROM incident_file_lines GROUP BY 1
