"""Entry point for `python -m gridshade` and for `spark-submit`."""

from gridshade.cli import main

if __name__ == "__main__":
    main()
