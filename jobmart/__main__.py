"""Entry point for `python -m jobmart` and for spark-submit."""

from jobmart.cli import main

if __name__ == "__main__":
    main()
