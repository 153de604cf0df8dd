"""Entry point for ``python -m tallyhouse.llm`` and for ``spark-submit``."""

from tallyhouse.llm.cli import main

if __name__ == "__main__":
    main()
