SELECT x.s AS product, x.o AS price, b.s AS band
FROM typed b
JOIN valued low ON low.s = b.s AND low.p = '{kg}minPrice'
JOIN valued high ON high.s = b.s AND high.p = '{kg}maxPrice' AND NOT isnan(high.number)
JOIN valued x ON x.p = '{kg}price' AND low.number <= x.number AND x.number < high.number
WHERE b.class = '{kg}PriceBand'
