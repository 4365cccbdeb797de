-- uses: gap_band_history
SELECT semaforo_brecha AS from_band, to_band, count(*) AS n_spells,
       avg(date_sub('day', valid_from, valid_to)) AS mean_days,
       100 * n_spells / sum(n_spells) OVER (PARTITION BY semaforo_brecha) AS pct
FROM (SELECT *, lead(semaforo_brecha) OVER (PARTITION BY codigo_unico ORDER BY spell_no) AS to_band
      FROM gap_band_history)
GROUP BY semaforo_brecha, to_band
