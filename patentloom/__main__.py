import sys

from patentloom.cli import main

sys.exit(main())
