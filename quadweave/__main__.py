"""CLI entry point. Run `python -m quadweave`, or pass this file to spark-submit."""

from quadweave.cli import main

if __name__ == "__main__":
    main()
