"""Entry point for ``python -m reelkin`` and ``spark-submit``."""

from reelkin.cli import main

if __name__ == "__main__":
    main()
