"""Entry point for `python -m obralens` and for `spark-submit`."""

from obralens.cli import main

if __name__ == "__main__":
    main()
