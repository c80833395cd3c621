-- Weekly sector ranks beside those of the week before.
-- uses: sector_growth
SELECT this.*, previous.position AS previous_position
FROM sector_growth AS this
LEFT JOIN sector_growth AS previous
    ON previous.block_code = this.block_code AND previous.week_start = this.week_start - 7
