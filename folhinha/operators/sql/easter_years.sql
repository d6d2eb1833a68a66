-- Easter Sunday of every Gregorian year by Meeus's algorithm, and by the legacy estimate.
SELECT Ano::INT AS Ano, easter, easter_as_written
FROM (
    SELECT
        Ano,
        Ano % 19 AS a,
        Ano // 100 AS b,
        Ano % 100 AS c,
        (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
        (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
        make_date(Ano, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter,
        make_date(Ano, 4, 1) - DATE '1899-12-30' AS s,
        (19 * a + 23) % 30 AS e,
        DATE '1899-12-30' + (7 * ceil((100 * s + 98 * e) / 700) - 6)::INT AS easter_as_written
    FROM range(1583, 4100) AS years(Ano)
)
