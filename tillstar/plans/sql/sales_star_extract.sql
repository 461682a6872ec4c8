-- uses: described_sales
SELECT * EXCLUDE (is_reconciled, sold_sku) FROM described_sales
