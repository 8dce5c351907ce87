import sys

from cellargrade.cli import main

sys.exit(main())
