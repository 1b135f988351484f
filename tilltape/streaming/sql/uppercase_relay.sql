-- DuckDB maps case one character at a time, so the letters that grow are spelled out first.
SELECT seq, msg_key,
       upper(list_reduce(
           ['ß=ss', 'ﬀ=ff', 'ﬁ=fi', 'ﬂ=fl', 'ﬃ=ffi', 'ﬄ=ffl', 'ﬅ=st', 'ﬆ=st', 'ŉ=ʼn'],
           lambda text, rule: replace(text, split_part(rule, '=', 1), split_part(rule, '=', 2)),
           body
       )) AS body
FROM text_log
WHERE text_log.body IS NOT NULL
