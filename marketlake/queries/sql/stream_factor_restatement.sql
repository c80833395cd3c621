-- Restated closes and factors, once all actions are in.
-- uses: ex_rights_preclose, adjust_factors
SELECT symbol, date, preclose, hfq_factor FROM ex_rights_preclose JOIN adjust_factors USING (symbol, date)
