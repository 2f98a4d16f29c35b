"""Entry point for `python -m authrisk` and for `spark-submit`."""

from authrisk.cli import main

if __name__ == "__main__":
    main()
