"""CLI entry point. Run ``python -m tillframe`` or pass this file to ``spark-submit``."""

from tillframe.cli import main

if __name__ == "__main__":
    main()
