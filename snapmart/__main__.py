"""Entry point for ``python -m snapmart`` and ``spark-submit``."""

from snapmart.cli import main

if __name__ == "__main__":
    main()
