from innpick.cli import main

main()
