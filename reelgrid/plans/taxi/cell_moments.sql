-- uses: cell_counts
SELECT 102951::BIGINT AS cube_cells, count(*) AS occupied_cells,
       coalesce(sum(pickups), 0)::BIGINT AS pickups,
       coalesce(sum(pickups), 0) / 102951 AS mean,
       sqrt(coalesce(sum(pickups * pickups), 0) / 102951 - mean * mean) AS sd
FROM cell_counts
