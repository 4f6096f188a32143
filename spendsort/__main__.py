import sys

from spendsort.cli import main

sys.exit(main())
