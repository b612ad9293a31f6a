import sys

from restockery.cli import main

sys.exit(main())
