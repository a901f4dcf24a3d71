"""Entry point for ``python -m tiercast`` and ``spark-submit``."""

from tiercast.cli import main

if __name__ == "__main__":
    main()
