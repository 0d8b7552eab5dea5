WITH reviews AS (SELECT * FROM remote WHERE endpoint = 'http://reviews.example/sparql'),
places AS (SELECT * FROM remote WHERE endpoint = 'http://places.example/sparql')
SELECT author.s AS review, author.o AS customer, home.o AS city, same.o AS place,
    rating.o AS stars, size.o AS population
FROM reviews author
JOIN reviews rating ON rating.s = author.s AND rating.p = '{rem}stars'
JOIN links home ON home.s = author.o AND home.p = '{kg}locatedIn'
JOIN graph same ON same.s = home.o AND same.p = '{owl}sameAs' AND same.o_kind = 2
JOIN places size ON size.s = same.o AND size.p = '{rem}population'
WHERE author.p = '{rem}author' AND author.o_kind = 2
