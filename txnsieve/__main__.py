"""Run a job with ``python -m txnsieve``, or pass this file to ``spark-submit``."""

from txnsieve.cli import main

if __name__ == "__main__":
    main()
