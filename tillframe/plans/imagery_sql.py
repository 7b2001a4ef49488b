"""DuckDB reference SQL for the imagery queries, run against views named after the tables."""

from tillframe.sources.schemas import BANDS

_PIXELS = """(
    SELECT *, (b4 - b1) / nullif(b4 + b1, 0) AS ndvi, coalesce(ndvi > 0.3e0, false) AS is_vegetation
    FROM pixels
)"""
_SAMPLES = f"""(
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS band, unnest([{", ".join(BANDS)}]) AS value FROM pixels
)"""
# ``t`` is the geotransform if it is six finite values, otherwise null. DuckDB lists are 1-indexed.
_SCENES = """(
    SELECT *, CASE WHEN len(geo_transform) = 6
                    AND len([term FOR term IN geo_transform IF isfinite(term)]) = 6
                   THEN geo_transform END AS t
    FROM scenes
)"""
_EXTENT = f"""
    {" + ".join(f"(count({band}) > 0)::INT" for band in BANDS)} AS band_count,
    max(x) + 1 AS width, max(y) + 1 AS height
"""
_NDVI_STATISTICS = """
    min(ndvi) AS ndvi_min, max(ndvi) AS ndvi_max, avg(ndvi) AS ndvi_mean,
    stddev_pop(ndvi) AS ndvi_std
"""
_COVER = "100 * count(*) FILTER (is_vegetation) / count(*) AS vegetation_percent"

NDVI_MAP = f"SELECT scene_id, y, x, ndvi FROM {_PIXELS}"

VEGETATION_MASK = f"SELECT scene_id, y, x, ndvi, is_vegetation FROM {_PIXELS}"

NDVI_STATISTICS = f"""
SELECT scene_id, count(ndvi) AS ndvi_count, {_NDVI_STATISTICS} FROM {_PIXELS} GROUP BY scene_id
"""

SCENE_INTERPRETATION = f"""
SELECT *, CASE WHEN ndvi_mean <= 0.3 THEN 'sparse' WHEN ndvi_mean <= 0.5 THEN 'moderate'
               WHEN ndvi_mean > 0.5 THEN 'dense' END AS vegetation_label,
          CASE WHEN ndvi_std <= 0.15 THEN 'low' WHEN ndvi_std <= 0.3 THEN 'moderate'
               WHEN ndvi_std > 0.3 THEN 'high' END AS variability_label
FROM ({NDVI_STATISTICS})
"""

SCENE_METADATA = f"""
SELECT scene_id, input_file, crs, geo_transform, coalesce(pixel_count, 0) AS pixel_count,
       coalesce(band_count, 0) AS band_count, width, height,
       sqrt(t[2] * t[2] + t[5] * t[5]) AS metres_per_pixel
FROM {_SCENES}
FULL JOIN (SELECT scene_id, count(*) AS pixel_count, {_EXTENT} FROM pixels GROUP BY scene_id)
USING (scene_id)
"""

BAND_STATISTICS = f"""
SELECT scene_id, band, scope, count(value) AS value_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM (SELECT scene_id, band, unnest(['all', 'opaque']) AS scope,
             unnest([value, CASE WHEN b6 > 0 THEN value END]) AS value
      FROM {_SAMPLES})
GROUP BY ALL
"""

SCENE_SUMMARY = f"""
SELECT scene_id, band, input_file, width, height, band_count, crs, geo_transform,
       band_min, band_max, band_mean, band_std,
       ndvi_min IS NOT NULL AS ndvi_computed, ndvi_min, ndvi_max, ndvi_mean, ndvi_std,
       vegetation_percent
FROM (SELECT scene_id, band, min(value)::DOUBLE AS band_min, max(value)::DOUBLE AS band_max,
             avg(value) AS band_mean, stddev_pop(value) AS band_std
      FROM {_SAMPLES} GROUP BY ALL)
JOIN (SELECT scene_id, {_EXTENT}, {_NDVI_STATISTICS}, {_COVER} FROM {_PIXELS} GROUP BY scene_id)
     USING (scene_id)
LEFT JOIN scenes USING (scene_id)
"""

VEGETATION_COVER = f"""
SELECT scene_id, count(*) AS pixel_count, count(*) FILTER (is_vegetation) AS vegetated_pixels,
       {_COVER}, count(*) FILTER (b6 > 0) AS opaque_pixels,
       100 * avg(is_vegetation::INT) FILTER (b6 > 0) AS opaque_vegetation_percent,
       vegetated_pixels * any_value(abs(t[2] * t[6] - t[3] * t[5])) AS vegetated_m2
FROM {_PIXELS} LEFT JOIN {_SCENES} USING (scene_id) GROUP BY scene_id
"""

NDVI_CLASSES = f"""
SELECT scene_id, class_name, count(*) FILTER (ndvi > above AND ndvi <= up_to) AS pixel_count,
       100 * pixel_count / nullif(count(ndvi), 0) AS share_percent
FROM {_PIXELS},
     (VALUES ('water', -2e0, 0e0), ('bare_soil', 0, 0.2), ('sparse', 0.2, 0.3),
             ('moderate', 0.3, 0.5), ('dense', 0.5, 0.7), ('very_dense', 0.7, 2)
     ) legend (class_name, above, up_to)
GROUP BY scene_id, class_name
"""

NDVI_OVERVIEWS = f"""
SELECT scene_id, level_no, y >> level_no AS block_y, x >> level_no AS block_x,
       count(*) AS pixel_count, count(ndvi) AS ndvi_count,
       count(*) FILTER (is_vegetation) AS vegetated_pixels, avg(ndvi) AS ndvi_mean
FROM (SELECT *, max(greatest(x, y)) OVER (PARTITION BY scene_id) AS reach FROM {_PIXELS})
JOIN (SELECT range::INT AS level_no FROM range(1, 32))
  ON level_no = 1 OR reach >> (level_no - 1) > 0
GROUP BY ALL
"""


def _contrast_stretch_sql(band: str) -> str:
    low, high = (
        f"sorted_{band}[ceil({p} * len(sorted_{band}) / 100)::INT]" for p in (2, 98)
    )
    return f"""CASE WHEN visible AND {high} > {low}
                    THEN least(greatest(floor(255 * ({band} - {low}) / ({high} - {low})), 0), 255)
                    ELSE 0 END::INT"""


RGB_COMPOSITE = f"""
WITH shown AS (
    SELECT *, coalesce(b6 > 0 AND b1 + b2 + b3 IS NOT NULL, false) AS visible FROM pixels
), ordered AS (
    SELECT scene_id, list_sort(list(b1)) AS sorted_b1, list_sort(list(b2)) AS sorted_b2,
           list_sort(list(b3)) AS sorted_b3
    FROM shown WHERE visible GROUP BY scene_id
)
SELECT scene_id, y, x, visible,
       {_contrast_stretch_sql("b1")} AS red, {_contrast_stretch_sql("b2")} AS green, {_contrast_stretch_sql("b3")} AS blue
FROM shown LEFT JOIN ordered USING (scene_id)
"""

GROUND_CELL_NDVI = f"""
SELECT scene_id, floor(t[1] + (x + 0.5e0) * t[2] + (y + 0.5e0) * t[3])::BIGINT AS cell_east,
       floor(t[4] + (x + 0.5e0) * t[5] + (y + 0.5e0) * t[6])::BIGINT AS cell_north,
       crs, count(*) AS pixel_count, avg(ndvi) AS ndvi_mean, {_COVER}
FROM {_PIXELS} JOIN {_SCENES} USING (scene_id)
WHERE crs IS NOT NULL AND t IS NOT NULL AND b6 > 0 AND ndvi IS NOT NULL
GROUP BY ALL
"""

NDVI_CHANGE = f"""
SELECT scene_id, cell_east, cell_north, crs, lag(scene_id) OVER flights AS previous_scene_id,
       ndvi_mean, lag(ndvi_mean) OVER flights AS previous_ndvi_mean,
       if(abs(ndvi_mean - previous_ndvi_mean) < 1e-9, 0, ndvi_mean - previous_ndvi_mean)
           AS ndvi_change
FROM ({GROUND_CELL_NDVI}) JOIN scenes USING (scene_id, crs)
WHERE captured_at IS NOT NULL
WINDOW flights AS (PARTITION BY crs, cell_east, cell_north ORDER BY captured_at, scene_id)
QUALIFY previous_scene_id IS NOT NULL
"""
