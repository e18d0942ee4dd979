"""Entry point for ``python -m evenkeel`` and ``spark-submit``."""

from evenkeel.cli import main

if __name__ == "__main__":
    main()
