-- The pairs of the latest pull.
-- uses: pulled_members
SELECT stock_symbol, block_code FROM pulled_members WHERE pulled_on = (SELECT max(pulled_on) FROM member_listing)
