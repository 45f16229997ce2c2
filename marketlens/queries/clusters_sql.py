"""DuckDB reference SQL for the sector silhouette, using pairwise distances. Fitted clusters have no reference SQL."""

from marketlens.queries.inputs_sql import FEATURE_CTES

SECTOR_SILHOUETTE = f"""
    WITH {FEATURE_CTES},
    members AS (
        SELECT ticker, source, sector, list(z_score ORDER BY feature_index) AS vector
        FROM scaled JOIN listings USING (ticker, source) WHERE sector IS NOT NULL GROUP BY ALL
    ),
    to_sectors AS (
        SELECT a.ticker, a.source, a.sector, b.sector AS other_sector,
               avg(list_distance(a.vector, b.vector) ** 2) AS distance
        FROM members a JOIN members b ON (a.ticker, a.source) <> (b.ticker, b.source) GROUP BY ALL
    ),
    silhouettes AS (
        SELECT sector, min(distance) FILTER (sector = other_sector) AS own,
               min(distance) FILTER (sector <> other_sector) AS nearest,
               coalesce((nearest - own) / nullif(greatest(own, nearest), 0), 0) AS value
        FROM to_sectors GROUP BY ticker, source, sector HAVING nearest IS NOT NULL
    )
    SELECT sector, count(*) AS n_instruments, avg(value) AS silhouette,
           (SELECT avg(value) FROM silhouettes) AS overall_silhouette
    FROM silhouettes GROUP BY sector"""
