WITH t AS (SELECT x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)),
f AS (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2 FROM t)
SELECT n, slope, intercept, r2,
       (SELECT sqrt(avg(power(t.y - (f.slope * t.x + f.intercept), 2))) FROM t) AS rmse
FROM f
