"""Entry point for running a corpus operator with ``python -m martwright.llm``."""

from martwright.llm.cli import main

if __name__ == "__main__":
    main()
