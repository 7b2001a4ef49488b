"""Column expressions for per-pixel NDVI and georeferencing."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillframe.functions.numbers import is_finite
from tillframe.sources.schemas import BANDS

OPACITY_BAND = "b6"


@dataclass(frozen=True)
class VegetationIndex:
    """NDVI settings: the one-based red and near-infrared bands, and the vegetation threshold."""

    red: int = 1
    nir: int = 4
    threshold: float = 0.3

    def __post_init__(self) -> None:
        if not all(1 <= band <= len(BANDS) for band in (self.red, self.nir)):
            raise ValueError(f"Bands are numbered from 1 to {len(BANDS)}")

    def ndvi(self) -> Column:
        """Compute (nir - red) / (nir + red) per Rouse et al. (1974), or null where undefined."""
        red = F.col(BANDS[self.red - 1])
        nir = F.col(BANDS[self.nir - 1])
        return F.try_divide(nir - red, nir + red)

    def is_vegetation(self) -> Column:
        """Check whether the NDVI is strictly above the threshold. The result is never null."""
        return F.coalesce(self.ndvi() > self.threshold, F.lit(False))


STANDARD_INDEX = VegetationIndex()


def is_opaque() -> Column:
    """Check whether a pixel holds image data, not transparent padding around the surveyed area."""
    return F.col(OPACITY_BAND) > 0


def has_usable_transform() -> Column:
    """Check whether ``geo_transform`` consists of exactly six finite numbers."""
    return (F.size("geo_transform") == 6) & F.forall("geo_transform", is_finite)


def geo_transform_coefficients() -> list[Column]:
    """Return the affine coefficients t0 to t5 of ``geo_transform``, or six nulls if it is invalid.

    Pixel (x, y) maps to easting = t0 + x*t1 + y*t2 and northing = t3 + x*t4 + y*t5.
    """
    valid_transform = F.when(has_usable_transform(), F.col("geo_transform"))
    return [F.get(valid_transform, index) for index in range(6)]


def metres_per_pixel() -> Column:
    """Return the ground sample distance along the image's x axis."""
    _, t1, _, _, t4, _ = geo_transform_coefficients()
    return F.sqrt(t1 * t1 + t4 * t4)


def pixel_area() -> Column:
    """Return the ground area of one pixel in square metres."""
    _, t1, t2, _, t4, t5 = geo_transform_coefficients()
    return F.abs(t1 * t5 - t2 * t4)
