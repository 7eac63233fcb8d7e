-- The demand table with its weeks numbered from both ends.
-- uses: weekly_demand, demand_calendar
SELECT * FROM weekly_demand JOIN demand_calendar USING (date)
