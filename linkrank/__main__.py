"""Entry point for ``python -m linkrank`` and for ``spark-submit``."""

from linkrank.cli import main

if __name__ == "__main__":
    main()
