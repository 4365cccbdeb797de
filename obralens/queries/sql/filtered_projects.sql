-- Each project under the lifecycle filter ALL and under its own lifecycle.
-- uses: projects
SELECT unnest(['ALL', lifecycle]) AS lifecycle_filter, sector, brecha, semaforo_brecha FROM projects
