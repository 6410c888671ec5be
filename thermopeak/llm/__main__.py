"""Entry point for ``python -m thermopeak.llm``."""

from thermopeak.llm.cli import main

if __name__ == "__main__":
    main()
