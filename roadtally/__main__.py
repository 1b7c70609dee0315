"""Entry point for `python -m roadtally` and for `spark-submit`."""

from roadtally.cli import main

if __name__ == "__main__":
    main()
