-- uses: ranked_products
SELECT * EXCLUDE ("Rank") FROM ranked_products ORDER BY "Rank"
