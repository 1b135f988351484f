SELECT industry, max(place) AS entries,
       string_agg(format(E'\n{}){}:{:,}\n', place, symbol, volume), '' ORDER BY place) AS leaderboard
FROM {{top_symbols_by_industry}}
GROUP BY industry
