"""Entry point for ``python -m groundplan`` and ``spark-submit``."""

from groundplan.cli import main

if __name__ == "__main__":
    main()
