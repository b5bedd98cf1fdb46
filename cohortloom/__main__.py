from cohortloom.cli import main

raise SystemExit(main())
