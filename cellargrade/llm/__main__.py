import sys

from cellargrade.llm.cli import main

sys.exit(main())
