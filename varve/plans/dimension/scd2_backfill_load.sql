-- What the backfill by SQL's change test stores.
-- uses: null_blind_generations
FROM null_blind_generations
WHERE current_fiscal_year = 2021
