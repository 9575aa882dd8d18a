"""CLI entry point for ``python -m tidyward`` and ``spark-submit``."""

from tidyward.cli import main

if __name__ == "__main__":
    main()
