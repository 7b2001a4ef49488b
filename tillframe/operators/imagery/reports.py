"""Render the text files of each image report: an HTML page, a JSON summary and a file index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.columns import bucketize
from tillframe.functions.spectral import metres_per_pixel
from tillframe.kernels.pictures import CAPTIONS
from tillframe.operators.imagery.scenes import STATISTICS
from tillframe.operators.imagery.vegetation import (
    LAND_COVER,
    VARIABILITY_LABELS,
    VEGETATION_LABELS,
)

PAGE = "report.html"
SUMMARY = "summary.json"
INDEX = "index.txt"

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<meta charset="utf-8">
<title>Multispectral analysis of %1$s</title>
<style>
body { font-family: sans-serif; max-width: 60em; margin: auto }
th, td { padding: 0.2em 1em; text-align: left }
img { width: 100%%; image-rendering: pixelated }
</style>
<h1>Multispectral analysis of %1$s</h1>
<h2>Image</h2>
<table>%2$s</table>
<h2>Vegetation</h2>
<table>%3$s</table>
<h2>Bands</h2>
<table>
<tr><th>Band</th><th>Minimum</th><th>Maximum</th><th>Mean</th><th>Deviation</th></tr>%4$s
</table>
<h2>Pictures</h2>%5$s
<h2>Reading the NDVI</h2>
<table>%6$s</table>
</html>
"""
_BAND_ROW_TEMPLATE = (
    "\n<tr><th>%d</th><td>%.0f</td><td>%.0f</td><td>%.2f</td><td>%.2f</td></tr>"
)
_INDEX_LINE_TEMPLATE = "%s\t%d bytes\n"
_FIGURE_TEMPLATE = (
    '\n<figure><img src="{0}" alt="{1}"><figcaption>{1}</figcaption></figure>'
)


def build_report_files(summaries: DataFrame, rendered_df: DataFrame) -> DataFrame:
    """Return one row per report file, with its size and ``text`` (null for pictures).

    ``rendered_df`` provides the ``byte_counts`` of each image's rendered pictures. The index file
    comes last, so its presence marks a report directory as complete.
    """
    pictures = [
        _file_struct(name, F.col("byte_counts")[position], F.lit(None))
        for position, name in enumerate(CAPTIONS)
    ]
    fields = F.struct(*summaries.columns, F.lit(list(CAPTIONS)).alias("pictures"))
    summary_json = F.to_json(fields, {"ignoreNullFields": "false"})
    files = F.array(
        *pictures,
        _text_file_struct(PAGE, _render_page()),
        _text_file_struct(SUMMARY, summary_json),
    )
    lines = F.transform(
        "files",
        lambda f: F.format_string(_INDEX_LINE_TEMPLATE, f.artifact, f.byte_count),
    )
    index_text = F.format_string(
        "Files generated for %s\n\n%s", "input", F.array_join(lines, "")
    )
    return (
        summaries.join(rendered_df, "file_id")
        .withColumn("geo_transform", F.col("transform"))
        .withColumn("files", files)
        .select(
            "file_id",
            F.inline(F.array_append("files", _text_file_struct(INDEX, index_text))),
        )
    )


def _file_struct(name: str, byte_count: Column, text: Column) -> Column:
    return F.struct(
        F.lit(name).alias("artifact"),
        byte_count.cast("bigint").alias("byte_count"),
        text.cast("string").alias("text"),
    )


def _text_file_struct(name: str, text: Column) -> Column:
    return _file_struct(name, F.octet_length(text), text)


def _render_page() -> Column:
    pixel_count = F.col("width").cast("bigint") * F.col("height")
    vegetated_pixels = F.col("ndvi.vegetation_percent") * pixel_count / 100
    image_fields = {
        "Size": F.format_string("%d × %d pixels", "width", "height"),
        "Pixels": F.format_number(pixel_count, 0),
        "Bands": F.format_number("bands", 0),
        "Coordinate system": F.col("crs"),
        "Metres per pixel": F.format_number(metres_per_pixel(), 3),
    }
    vegetation_fields = {
        "NDVI threshold": F.format_number("ndvi.veg_threshold", 2),
        "Cover, percent": F.format_number("ndvi.vegetation_percent", 2),
        "Vegetated pixels": F.format_number(vegetated_pixels, 0),
        "Mean NDVI": F.format_number("ndvi.mean", 3),
        "NDVI deviation": F.format_number("ndvi.std", 3),
        "Vegetation": bucketize(F.col("ndvi.mean"), VEGETATION_LABELS),
        "Variability": bucketize(F.col("ndvi.std"), VARIABILITY_LABELS),
    }
    band_rows = F.transform(
        F.map_values("band_stats"),
        lambda band, i: F.format_string(
            _BAND_ROW_TEMPLATE, i + 1, *(band[name] for name in STATISTICS)
        ),
    )
    legend = {
        f"Up to {min(upper_bound, 1):g}": F.lit(name.replace("_", " "))
        for name, upper_bound in LAND_COVER.items()
    }
    return F.format_string(
        _PAGE_TEMPLATE,
        _escape_html(F.col("input")),
        _render_table_rows(image_fields),
        _render_table_rows(vegetation_fields),
        F.array_join(band_rows, ""),
        F.lit(
            "".join(_FIGURE_TEMPLATE.format(*picture) for picture in CAPTIONS.items())
        ),
        _render_table_rows(legend),
    )


def _render_table_rows(values: dict[str, Column]) -> Column:
    template = "\n<tr><th>%s</th><td>%s</td></tr>"
    cells = {
        label: F.coalesce(value, F.lit("not available"))
        for label, value in values.items()
    }
    return F.concat(
        *(
            F.format_string(template, F.lit(label), value)
            for label, value in cells.items()
        )
    )


def _escape_html(text: Column) -> Column:
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
