"""Entry point for `python -m curbwatch` and spark-submit."""

from curbwatch.cli import main

if __name__ == "__main__":
    main()
