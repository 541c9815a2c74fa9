"""Entry point for ``python -m bagwarden.llm`` and spark-submit."""

from bagwarden.llm.cli import main

if __name__ == "__main__":
    main()
