WITH centred AS (
    SELECT *, count(*) OVER peers AS n,
        CO2_level - avg(CO2_level) OVER peers AS c,
        humidity - avg(humidity) OVER peers AS h,
        temperature - avg(temperature) OVER peers AS t,
        var_samp(CO2_level) OVER peers AS cc,
        var_samp(humidity) OVER peers AS hh,
        var_samp(temperature) OVER peers AS tt,
        covar_samp(CO2_level, humidity) OVER peers AS ch,
        covar_samp(CO2_level, temperature) OVER peers AS ct,
        covar_samp(humidity, temperature) OVER peers AS ht
    FROM possible_pairs
    WINDOW peers AS (PARTITION BY area)
),
scored AS (
    SELECT *,
        cc * (hh * tt - ht * ht) - ch * (ch * tt - ht * ct) + ct * (ch * ht - hh * ct)
            AS determinant,
        (
            c * c * (hh * tt - ht * ht) + h * h * (cc * tt - ct * ct) + t * t * (cc * hh - ch * ch)
            + 2 * c * h * (ct * ht - ch * tt)
            + 2 * c * t * (ch * ht - ct * hh)
            + 2 * h * t * (ch * ct - cc * ht)
        ) / nullif(determinant, 0) AS score
    FROM centred
)
SELECT area, device, timestamp, CO2_level, humidity, temperature, score
FROM scored
WHERE n >= 4 AND determinant > 1e-12 * cc * hh * tt AND score > 16
