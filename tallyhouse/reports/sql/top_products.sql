-- uses: ranked_products
SELECT * FROM ranked_products WHERE "Rank" <= 10 ORDER BY "Rank"
