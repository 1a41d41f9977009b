from rulepress.cli import main

raise SystemExit(main())
