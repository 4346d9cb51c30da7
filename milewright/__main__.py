"""Entry point for ``python -m milewright`` and ``spark-submit``."""

from milewright.cli import main

if __name__ == "__main__":
    main()
