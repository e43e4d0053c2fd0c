"""Corpus CLI entry point. Run `python -m flightlens.llm` or pass this file to `spark-submit`."""

from flightlens.llm.cli import main

if __name__ == "__main__":
    main()
