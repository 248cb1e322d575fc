"""Entry point for ``python -m staycast`` and ``spark-submit``."""

from staycast.cli import main

if __name__ == "__main__":
    main()
