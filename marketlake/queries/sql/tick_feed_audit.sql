-- Each date's delivered ticks, divided into redeliveries, invalid ticks and trades.
-- uses: valid_trades, class_patterns
SELECT date, ticks, ticks - distinct_ticks AS redeliveries, distinct_ticks - count(seq) AS invalid,
       count(seq) AS trades,
       count(seq) FILTER (
           ts::TIME < '09:30' OR (ts::TIME >= '11:30' AND ts::TIME < '13:00') OR ts::TIME >= '15:00'
       ) AS off_session,
       count(seq) FILTER (NOT EXISTS (FROM class_patterns WHERE regexp_matches(symbol, pattern))) AS unclassified
FROM (SELECT ts::DATE AS date, count(*) AS ticks, count(DISTINCT seq) AS distinct_ticks FROM ticks GROUP BY ALL)
LEFT JOIN valid_trades USING (date)
GROUP BY date, ticks, distinct_ticks
