"""Sales, crop-yield and drone-imagery analytics on Apache Spark."""

__version__ = "0.1.0"
