"""Entry point for `python -m cartlode` and for `spark-submit`."""

from cartlode.cli import main

if __name__ == "__main__":
    main()
