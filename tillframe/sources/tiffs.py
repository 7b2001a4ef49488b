"""Read a folder of GeoTIFF files as the image uploads table."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillframe.functions.clock import from_instant

TIFF = "tiff"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_OPTIONS = {"pathGlobFilter": "*.{tif,tiff,TIF,TIFF}", "recursiveFileLookup": "true"}


def read_tiff_uploads(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    """Read one row per file, using its path hash as ID and UTC modification time as upload time."""
    files = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**_OPTIONS)
        .load(location)
    )
    return files.select(
        F.shiftrightunsigned(F.xxhash64("path"), 1).alias("file_id"),
        F.col("path").alias("file_path"),
        from_instant("modificationTime").alias("uploaded_at"),
        F.col("content").alias("file_bytes"),
    )
