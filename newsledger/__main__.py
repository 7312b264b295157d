"""Entry point for ``python -m newsledger`` and ``spark-submit``."""

from newsledger.cli import main

if __name__ == "__main__":
    main()
