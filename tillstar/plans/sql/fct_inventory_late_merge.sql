-- uses: fct_inventory
-- Merging load by load ends where a full build does.
SELECT * FROM fct_inventory
